WITH s AS (SELECT DISTINCT sport FROM sport_declarations WHERE sport IS NOT NULL),
d AS (SELECT * FROM s UNION ALL
      SELECT * FROM (VALUES ('Course à pied'), ('Vélo'), ('Marche'), ('Natation')) v(sport)
      WHERE NOT EXISTS (SELECT 1 FROM s))
SELECT CAST(row_number() OVER (ORDER BY sport) AS INTEGER) AS sport_rank, sport FROM d
