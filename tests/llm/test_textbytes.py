"""Word hashes of texts longer than a block, and the memory that they leave behind."""

import pyarrow as pa

from meterline.llm import textbytes


def test_hashes_do_not_depend_on_the_place_in_a_long_text():
    words = [f"word{n}" for n in range(2_000)] * 20 + ["x" * 300_000, "end"]
    found = textbytes.find_words(pa.array([" ".join(words)])).hashes.tolist()
    alone = dict(zip(words, textbytes.find_words(pa.array(words)).hashes.tolist()))
    assert found == [alone[w] for w in words] and len(set(found)) == 2_002


def test_little_is_kept_after_a_short_text():
    powers = textbytes._Powers(textbytes.BYTE_STEP)
    powers.upto(100)
    assert sum(table.nbytes for table in powers.tables) < 4e6
