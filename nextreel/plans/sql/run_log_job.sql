SELECT run, unnest(array_pop_back(regexp_split_to_array(line || chr(10), '\r\n|\r|\n'))) AS line
FROM $described_records
WHERE severity >= 3
