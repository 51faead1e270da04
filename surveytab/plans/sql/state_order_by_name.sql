-- State names in reader order: letters ignoring accents and case first, then the exact text.
WITH s AS (SELECT DISTINCT Nome_UF AS state FROM municipalities WHERE Nome_UF IS NOT NULL),
o AS (SELECT state, row_number() OVER (ORDER BY state COLLATE noaccent.nocase, state)::INTEGER AS position FROM s)
SELECT state, position, (count(*) OVER () + 1 - position)::INTEGER AS reverse_position FROM o
