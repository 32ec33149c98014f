"""Concert audience analytics: loyalty, reach, ages, recommendations and ticket streams."""
