-- uses: bus_changes, ride_seconds
SELECT 'ride' AS measure, seconds FROM ride_seconds
UNION ALL
SELECT 'transfer', transfer_s // 60 * 60 FROM bus_changes WHERE transfer_s > 605
UNION ALL
SELECT 'late_transfer', transfer_s // 60 * 60 FROM bus_changes WHERE transfer_s > 4200
