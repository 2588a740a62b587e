"""DataFrame transformations that build the conformed, staging, fact and monthly models from raw records."""
