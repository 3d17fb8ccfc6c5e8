-- Builds on: eta_training_rows
SELECT * FROM eta_training_rows
