"""Writers: staged tables, metrics and leaderboard text, exported reports."""
