-- Raw export lines joined into CSV records; the nine computed fields of every record with 66 or more fields, as text.
WITH numbered AS (
  SELECT file_name, line_number, line,
         (length(line) - length(replace(line, '"', ''))) % 2 AS odd
  FROM listing_lines
),
parity AS (
  SELECT *, coalesce(sum(odd) OVER (PARTITION BY file_name ORDER BY line_number
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 AS before
  FROM numbered
),
starts AS (
  SELECT *, max(CASE WHEN before = 0 THEN line_number END) OVER (PARTITION BY file_name ORDER BY line_number
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_start
  FROM parity
),
records AS (
  SELECT file_name, record_start, string_agg(line, chr(10) ORDER BY line_number) AS record
  FROM starts
  GROUP BY file_name, record_start
),
kept AS (
  SELECT record FROM records
  WHERE record <> '' AND record NOT IN (SELECT line FROM listing_lines WHERE line_number = 1)
),
fields AS (
  SELECT list_transform(
           regexp_extract_all(',' || record, ',("[^"]*(?:""[^"]*)*"[^,]*|[^,]*)', 1),
           lambda x: CASE WHEN regexp_full_match(x, '(?s)"[^"]*(?:""[^"]*)*".*')
                          THEN replace(regexp_extract(x, '(?s)^"([^"]*(?:""[^"]*)*)"', 1), '""', '"')
                               || regexp_extract(x, '(?s)^"[^"]*(?:""[^"]*)*"(.*)$', 1)
                          ELSE x END) AS f
  FROM kept
),
pos AS (
  SELECT len(f) AS n_fields, f[8] AS city, f[11] AS daysonmarket, f[13] AS description,
         f[15] AS engine_displacement, f[28] AS horsepower, f[43] AS make_name, f[46] AS model_name,
         f[49] AS price, f[66] AS year
  FROM fields
)
SELECT city, daysonmarket, description, engine_displacement, horsepower, make_name, model_name, price, year FROM pos WHERE n_fields >= 66
