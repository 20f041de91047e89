"""tripframe: vehicle GPS pings to trips, as Spark DataFrame jobs."""
