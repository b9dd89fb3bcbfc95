-- The well-formed records of the charging statistics files.
WITH lines AS (
    SELECT file_id, tier, snapshot_date, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) || ',' AS line
    FROM charger_files
), records AS (
    SELECT *, regexp_extract_all(line, '("([^"]|"")*"|[^",]*),') AS pieces,
           [CASE WHEN p LIKE '"%' THEN replace(p[2:-3], '""', '"') ELSE p[:-2] END FOR p IN pieces] AS fields
    FROM lines
)
SELECT file_id, tier, snapshot_date, nullif(fields[1], '') AS place,
       $number{fields[4]} AS vehicles, $number{fields[6]} AS charge_points
FROM records WHERE len(pieces) = 12 AND array_to_string(pieces, '') = line
