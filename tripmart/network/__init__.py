"""Graph analyses with zones as nodes and trip routes as edges."""
