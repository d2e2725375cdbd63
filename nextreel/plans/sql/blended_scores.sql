WITH seen AS $interactions
SELECT * FROM $scaled_scores
