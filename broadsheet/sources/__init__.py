"""Sources and sinks: input tables, the raw lake, the topic, the warehouse and the governance logs."""
