-- query: ticket_last_sighting
WITH current AS (SELECT summons_id, plate, issued_at FROM tickets
  QUALIFY row_number() OVER (PARTITION BY summons_id ORDER BY received_at DESC) = 1),
sightings AS (SELECT DISTINCT plate, read_id, read_at, camera_id FROM camera_reads WHERE plate IS NOT NULL AND read_at IS NOT NULL)
SELECT c.summons_id, c.plate, c.issued_at, s.read_id, s.read_at, s.camera_id
FROM current c LEFT JOIN sightings s ON s.plate = c.plate AND s.read_at <= c.issued_at
QUALIFY row_number() OVER (PARTITION BY c.summons_id ORDER BY s.read_at DESC NULLS LAST, s.read_id) = 1
