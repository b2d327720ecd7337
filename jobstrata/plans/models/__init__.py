"""Models for salaries, remote work, categories, role families and posting volumes."""
