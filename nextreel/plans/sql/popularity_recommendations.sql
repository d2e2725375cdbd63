WITH seen AS $interactions
SELECT * FROM $unseen_chart WHERE rank <= 10
