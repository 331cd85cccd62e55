"""Fleet calculations, implemented as DataFrame transformations."""
