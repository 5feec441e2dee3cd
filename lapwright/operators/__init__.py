"""DataFrame transformations: extraction, cleaning, joins, validation and ordering."""
