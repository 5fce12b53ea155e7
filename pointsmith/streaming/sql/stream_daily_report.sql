$daily_cumulative_report
