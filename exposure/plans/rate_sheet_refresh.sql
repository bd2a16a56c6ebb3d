-- A refreshed sheet holds exactly the rows of a new one at ${as_of}.
SELECT * FROM ${sheet} s
