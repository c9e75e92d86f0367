-- Every non-blank record with its header's names and its values; a missing value is null.
SELECT extract_name, header_line, string_split(header_line, ',') AS names,
       regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^,"\r\n]*),)+') AS well_formed,
       [CASE WHEN text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                               '1.#IND', '1.#QNAN', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')
             THEN text END
        FOR text IN [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                     FOR field IN regexp_extract_all(record_text || ',',
                                                     '("(?:[^"]|"")*"|[^,"]*),', 1)]] AS fields,
       coalesce(well_formed AND len(fields) <= len(names), false) AS fits
FROM extract_records
WHERE NOT regexp_full_match(record_text, ' *')
