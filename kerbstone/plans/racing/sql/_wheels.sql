SELECT * FROM (VALUES (1, 'FL'), (2, 'FR'), (3, 'RL'), (4, 'RR')) AS w(place, wheel)
