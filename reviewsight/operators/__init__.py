"""DataFrame -> DataFrame operators over reviews, businesses and friendships."""
