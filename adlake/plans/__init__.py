"""The jobs. Each job function takes ``(spark, root)``, reads the landed tables it needs from ``root``,
and returns a DataFrame; the ``*_from`` / DataFrame-level functions beside them hold the logic so it can
be composed and tested on small inputs."""
