-- The staged trades that can be typed.
SELECT * EXCLUDE (sound) FROM {{typed_trades: staged_trades}} WHERE sound
