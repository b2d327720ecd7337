"""Job market reports: companies, locations, salaries and trends."""
