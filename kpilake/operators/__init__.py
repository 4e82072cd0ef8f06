"""DataFrame -> DataFrame transformations of every layer. None of them touches storage."""
