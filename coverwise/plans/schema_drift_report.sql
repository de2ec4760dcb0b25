-- Per archive and header column: members carrying it and its first position.
WITH h AS (
  SELECT archive, member, string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END, ',') AS names
  FROM landed_lines WHERE line_no = 1 AND lower(member) LIKE '%.csv'
), c AS (
  SELECT archive, member, unnest(names) AS column_name, unnest(range(1, len(names) + 1)) AS position FROM h
)
SELECT archive, column_name, count(DISTINCT member)::BIGINT AS members, min(position)::INTEGER AS position
FROM c GROUP BY archive, column_name
