"""Readers: typed tables, replayable line feeds, text folders, Kafka and generated inputs."""
