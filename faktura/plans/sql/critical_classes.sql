-- Predicted labels with agreement below 0.8.
SELECT * FROM ({{feedback_by_class}}) WHERE accuracy < 0.8
