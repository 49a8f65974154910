"""The named analyses. Each public query function takes ``(spark, tables)``, where
``tables`` is a folder holding ``<table>.parquet`` datasets, and returns a lazy
DataFrame; the ``*_from`` variants take already-loaded frames."""
