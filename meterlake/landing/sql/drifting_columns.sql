SELECT * FROM drifting
