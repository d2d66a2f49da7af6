-- The staged users that can be typed.
SELECT * EXCLUDE (sound) FROM {{typed_users: staged_users}} WHERE sound
