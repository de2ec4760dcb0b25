-- Premises per subsidy status by postcode, district and lot, for authority postcodes.
WITH counts AS (
  SELECT Postcode, Local_Authority_District, Lot_Name,
         count(UPRN) FILTER (WHERE subsidy_control_status = 'Gigabit Grey/Black')::BIGINT AS "Gigabit Grey/Black",
         count(UPRN) FILTER (WHERE subsidy_control_status = 'Gigabit Under Review')::BIGINT AS "Gigabit Under Review",
         count(UPRN) FILTER (WHERE subsidy_control_status = 'Gigabit White')::BIGINT AS "Gigabit White"
  FROM gigabit_readiness GROUP BY Postcode, Local_Authority_District, Lot_Name
)
SELECT d.pcds, d.lat, d.long, d.oslaua, l.ladnm, c.*,
       '{' || CAST(d.lat AS VARCHAR) || ', ' || CAST(d.long AS VARCHAR) || '}' AS geo_point_2d
FROM postcode_directory d
JOIN districts l ON d.oslaua = l.ladcd
JOIN counts c ON d.pcds = c.Postcode
WHERE l.cauthnm = 'West of England'
