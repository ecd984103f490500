"""Change detection gates that trigger downstream work only when a monitored table has changed."""
