"""DataFrame -> DataFrame operators, usable on batch and streaming inputs."""
