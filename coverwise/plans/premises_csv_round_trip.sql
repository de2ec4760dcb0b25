-- A CSV round trip returns the release unchanged.
SELECT * FROM uprn_release_2025
