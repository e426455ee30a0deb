SELECT * EXCLUDE (edition) FROM daily_marts WHERE edition = 'reissued'
