-- Latest vehicle reading per device; ties to the greatest id, location, speed (nulls lowest).
SELECT deviceId, "timestamp", id, location, speed
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY deviceId ORDER BY "timestamp" DESC,
        id DESC NULLS LAST, location DESC NULLS LAST, speed DESC NULLS LAST) AS rn
      FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE rn = 1
