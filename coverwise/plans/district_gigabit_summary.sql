-- Premises, gigabit availability and status counts per known district (2025).
SELECT d.ladcd, d.ladnm, d.cauthnm,
       count(*)::BIGINT AS premises,
       count(*) FILTER (WHERE u.current_gigabit)::BIGINT AS gigabit,
       count(*) FILTER (WHERE u.current_gigabit) * 100.0 / nullif(count(u.current_gigabit), 0) AS gigabit_pct,
       count(*) FILTER (WHERE u.subsidy_control_status = 'Gigabit Grey/Black')::BIGINT AS gb,
       count(*) FILTER (WHERE u.subsidy_control_status = 'Gigabit Under Review')::BIGINT AS ur,
       count(*) FILTER (WHERE u.subsidy_control_status = 'Gigabit White')::BIGINT AS white
FROM uprn_release_2025 u JOIN districts d ON u.local_authority_district_ons_code = d.ladcd
GROUP BY d.ladcd, d.ladnm, d.cauthnm
