SELECT record_id, module, line
FROM $described_records
WHERE level IN ('WARNING', 'ERROR', 'CRITICAL')
