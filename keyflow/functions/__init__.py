"""Column-level helpers: framed Avro codec, JSON fields typed by their JSON type, alert rules, record transforms."""
