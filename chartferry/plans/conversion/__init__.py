"""Convert charted forms to the target chart system's concepts and validate the results."""
