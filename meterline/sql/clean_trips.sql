SELECT * FROM cleaned
