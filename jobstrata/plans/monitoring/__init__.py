"""Feed monitoring: data quality, topic and API health, and delivery volumes."""
