-- Holdout placement predictions, each (run_id, student_id) once.
SELECT DISTINCT * FROM class_predictions WHERE fold = 0
