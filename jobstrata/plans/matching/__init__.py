"""Entity resolution for vacancies and companies."""
