from barsieve.cli import main

main()
