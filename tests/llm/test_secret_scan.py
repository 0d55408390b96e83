"""Spans and ownership of secrets.  All credentials here are made up for the test."""

import hashlib
import random
import re

from meterline.llm.secret_scan import scan_secrets

SCHEMA = "doc_id long, text string, source string, value int"
HEX = "0123456789abcdef0123456789abcdef"
KEY = "-----BEGIN RSA PRIVATE KEY-----\n"
ASSIGN = r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def plain_base(text):
    """Base spans found by trying every start, from left to right."""
    found = []
    for number, (kind, pattern, group, least) in enumerate([("assign", ASSIGN, 1, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]):
        at = 0
        while at < len(text or ""):
            match = re.compile(pattern).match(text, at)
            if match and len(match[group]) >= least:
                found.append((at, number, f"{kind}:{at}:{match.end()}"))
            at = match.end() if match else at + 1
    return [span for *_, span in sorted(found)]


def test_base_spans(spark):
    rng = random.Random(5)
    pieces = ["token", "PassWord", "api_key", "apikey", "secret", "=", ": ", '"', "' ", HEX, HEX[:20], "AKIA", "AKIAABCDEFGH1234", "é\U0001f600", " ", "\n", "Zx81-kQ/"]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randrange(25))), rng.choice("ab"), 1) for i in range(400)] + [(400, None, None, 1), (401, HEX, None, 1)]
    got = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        want, r = plain_base(text), got[i]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")] == want
        assert len(r.verdicts.split(",")) == len(r.spans.split(","))


def test_ownership(spark):
    live, example = "ghp_Zx81kQpLmW02sVbN77yT", "ghp_Ab12cD34eF56gH78iJ90"
    rows = [(i, f"{example} {i}", f"owner {i % 4}", 1) for i in range(12)]
    # Mirrored in a second source, and copied within one source only.
    rows += [(20, live, "a", 1), (21, f"mirror {live}", "b", 1)] + [(30 + i, f"AKIAQWERTYUIOP12 {i}", "a", 1) for i in range(12)]
    rows += [(50, KEY + "Ab1/xY7+qK2m" * 7_000, "a", 1), (51, "token=aaaaaaaaaa", "a", 1), (None, live, None, 1), (21, f"mirror {live}", "b", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.spans, r.verdicts) for r in scan_secrets(docs, max_owners=3, max_repositories=9).collect()}
    assert got[3] == ("prefixed:0:24", "copied")
    assert got[20] == ("prefixed:0:24", "live") and got[21] == ("prefixed:7:31", "live")
    assert got[35] == ("access:0:16", "live")
    assert got[50] == (f"key_block:0:{len(KEY) + 84_000}", "live")
    assert got[51] == ("assign:0:16", "weak")
    # With all values as one repository, nothing is spread widely.
    assert {r.n_copied for r in scan_secrets(docs, repository="value").collect()} == {0}


def test_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], SCHEMA)).count() == 0
