SELECT ticket_id, * EXCLUDE (ticket_id, op)
FROM ticket_changes
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY change_id DESC) = 1 AND op <> 'D'
