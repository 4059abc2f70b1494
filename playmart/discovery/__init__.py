"""Discovery of related songs, artists and listeners from listening behaviour."""
