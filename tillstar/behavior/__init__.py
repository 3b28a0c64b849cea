"""Behavioral analytics: sessions, funnels, attribution, customer value, identity resolution and product affinity."""
