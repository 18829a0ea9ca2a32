"""Small linear models trained on earlier seasons and used to score later ones."""
