"""Customer engagement jobs: habits, retention, lifecycle, segments and campaigns."""
