-- One vehicle row per non-null id: the latest by timestamp (null timestamps last);
-- rows tied there are told apart by their values, greatest first.
SELECT id, deviceId, "timestamp", location, speed, direction, make, model, year, fueltype
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY "timestamp" DESC NULLS LAST,
        deviceId DESC NULLS LAST, location DESC NULLS LAST, speed DESC NULLS LAST, direction DESC NULLS LAST,
        make DESC NULLS LAST, model DESC NULLS LAST, year DESC NULLS LAST, fueltype DESC NULLS LAST) AS rn
      FROM vehicle_data WHERE id IS NOT NULL)
WHERE rn = 1
