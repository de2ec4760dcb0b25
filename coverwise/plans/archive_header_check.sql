-- Per archive: CSV members, distinct headers, whether they all agree.
WITH h AS (
  SELECT archive, member, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS header
  FROM landed_lines WHERE line_no = 1 AND lower(member) LIKE '%.csv'
)
SELECT archive, count(*)::BIGINT AS members, count(DISTINCT header)::BIGINT AS headers,
       count(DISTINCT header) = 1 AS same_header
FROM h GROUP BY archive
