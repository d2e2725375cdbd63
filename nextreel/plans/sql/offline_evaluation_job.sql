WITH pairs AS $temporal_split,
    seen AS (SELECT * FROM pairs WHERE split = 'train'),
    held_out AS (SELECT * FROM pairs WHERE split = 'test')
SELECT * FROM $model_metrics
