"""DataFrame -> DataFrame building blocks of the atlas."""
