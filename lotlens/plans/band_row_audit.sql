-- Records read, valid and rejected for the band report.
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
),
typed AS (
  SELECT n_fields,
         nullif(city, '') AS city,
         CASE WHEN regexp_full_match(daysonmarket, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN try_cast(trim(daysonmarket, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS daysonmarket,
         nullif(description, '') AS description,
         CASE WHEN regexp_full_match(engine_displacement, '[ \t\n\v\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\v\f\r]*') THEN try_cast(trim(engine_displacement, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) WHEN regexp_full_match(engine_displacement, '[ \t\n\v\f\r]*[+-]?(?i:nan)[ \t\n\v\f\r]*') THEN CAST('NaN' AS DOUBLE) END AS engine_displacement,
         CASE WHEN regexp_full_match(horsepower, '[ \t\n\v\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\v\f\r]*') THEN try_cast(trim(horsepower, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) WHEN regexp_full_match(horsepower, '[ \t\n\v\f\r]*[+-]?(?i:nan)[ \t\n\v\f\r]*') THEN CAST('NaN' AS DOUBLE) END AS horsepower,
         nullif(make_name, '') AS make_name,
         nullif(model_name, '') AS model_name,
         CASE WHEN regexp_full_match(price, '[ \t\n\v\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\v\f\r]*') THEN try_cast(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) WHEN regexp_full_match(price, '[ \t\n\v\f\r]*[+-]?(?i:nan)[ \t\n\v\f\r]*') THEN CAST('NaN' AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(year, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN try_cast(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(price, '[ \t\n\v\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\v\f\r]*') AND isfinite(try_cast(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN try_cast(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS finite_price,
         CASE WHEN regexp_full_match(year, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN try_cast(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS int_year,
         CASE WHEN regexp_full_match(daysonmarket, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') THEN try_cast(trim(daysonmarket, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS int_days,
         city AS city_text, make_name AS make_text, model_name AS model_text
  FROM pos
)
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(*) FILTER (WHERE n_fields >= 66 AND finite_price IS NOT NULL AND int_year IS NOT NULL AND int_days IS NOT NULL) AS BIGINT) AS valid_records,
       CAST(count(*) - count(*) FILTER (WHERE n_fields >= 66 AND finite_price IS NOT NULL AND int_year IS NOT NULL AND int_days IS NOT NULL) AS BIGINT) AS rejected_records
FROM typed
