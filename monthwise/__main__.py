from monthwise.cli import main

main()
