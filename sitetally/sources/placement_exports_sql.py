"""Plain DuckDB SQL that extracts the valid data lines from the ad server's exports."""

EXPORT_LINES = r"""
split_lines AS (
    SELECT file_name, exported_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM placement_exports)),
split_fields AS (
    SELECT *, [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM split_lines),
export_lines AS (
    SELECT l.file_name, l.exported_at, l.line_no,
           l.fields[list_position(h.fields, 'Placement ID')] AS placement_id,
           nullif(l.fields[list_position(h.fields, 'Placement')], '') AS placement
    FROM split_fields l JOIN split_fields h ON h.file_name = l.file_name AND h.line_no = 10
    WHERE l.line_no > 10 AND list_has_all(h.fields, ['Placement ID', 'Placement'])
      AND len(l.fields) = len(h.fields) AND regexp_full_match(placement_id, '[0-9]+'))"""
