SELECT coalesce(source_channel, 'unknown') AS source_channel, pqrs_type, count(*) AS ticket_count FROM tickets GROUP BY ALL
