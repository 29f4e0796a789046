-- Offset continuity per topic partition.
SELECT topic, "partition", MIN("offset") AS first_offset, MAX("offset") AS last_offset, COUNT(*) AS messages,
       MAX("offset") - MIN("offset") + 1 - COUNT(*) AS missing_offsets
FROM feed_messages GROUP BY topic, "partition"
