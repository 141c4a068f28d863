SELECT *
FROM counted_events
WHERE contains(device_names, 'infusion pump')
    AND date_received BETWEEN DATE '2023-07-01' AND DATE '2026-06-30'
