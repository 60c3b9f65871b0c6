WITH RECURSIVE moves AS (
    SELECT a.region_id AS origin, b.region_id AS destination
    FROM (SELECT * FROM spells WHERE operation != 'D' AND event_time < '2025-11-01' AND next_time >= '2025-11-01') a
    FULL JOIN (SELECT * FROM spells
               WHERE operation != 'D' AND event_time < '2025-12-01' AND next_time >= '2025-12-01') b
    USING (employee_id)
),
places AS (
    SELECT region_id, (SELECT count(*) FROM moves WHERE origin = region_id) AS opened,
           (SELECT count(*) FROM moves WHERE destination = region_id) AS closed,
           (SELECT count(*) FROM moves WHERE destination = region_id AND origin IS NULL) AS hires
    FROM (SELECT origin AS region_id FROM moves UNION SELECT destination FROM moves) WHERE region_id IS NOT NULL
),
flows AS (
    SELECT origin, destination, count(*) / opened AS part, 0 AS hires
    FROM moves JOIN places ON origin = region_id WHERE destination IS NOT NULL GROUP BY origin, destination, opened
    UNION ALL
    SELECT region_id, region_id, (opened = 0)::INTEGER, hires FROM places
),
months AS (
    SELECT 0 AS months_ahead, region_id, closed::DOUBLE AS headcount FROM places
    UNION ALL
    SELECT months_ahead + 1, destination, sum(headcount * part + hires)
    FROM months JOIN flows ON origin = region_id WHERE months_ahead < 12 GROUP BY months_ahead, destination
)
SELECT * FROM months
