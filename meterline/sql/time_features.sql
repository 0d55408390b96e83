SELECT * FROM featured
