"""Reading and writing named datasets described by declarative specs."""
