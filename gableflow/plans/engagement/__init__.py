"""Short-video engagement: streams of likes, comments and forwards, joined to posts and user profiles."""
