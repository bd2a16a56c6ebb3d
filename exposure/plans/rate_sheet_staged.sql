-- The staged sheet returns exactly the rows of the sheet at ${as_of}.
SELECT * FROM ${sheet} s
